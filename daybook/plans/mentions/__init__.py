"""Graph analysis of `#123` mentions between issues and pull requests."""
