"""Schema definitions for the corpus tables."""

from __future__ import annotations

from daybook.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# Evaluation items that must be excluded from training data.
BENCHMARK = Table("benchmark", "item_id bigint, text string")

PAGES = Table("pages", "page_id bigint, url string, html string")

EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
