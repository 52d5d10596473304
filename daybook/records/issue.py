"""Issue schema for the tracker's REST API. Pull requests are issues with `pull_request` set."""

from daybook.records.schema import Field, Kind, Record

STATES = ("open", "closed")

# Field names and order match the API response.

USER = Record.of(
    "login",
    Field("id", Kind.LONG),
    "node_id",
    "avatar_url",
    "gravatar_id",
    "url",
    "html_url",
    "followers_url",
    "following_url",
    "gists_url",
    "starred_url",
    "subscriptions_url",
    "organizations_url",
    "repos_url",
    "events_url",
    "received_events_url",
    "type",
    "user_view_type",
    Field("site_admin", Kind.BOOL),
)

LABEL = Record.of(
    Field("id", Kind.LONG),
    "node_id",
    "url",
    "name",
    "color",
    Field("default", Kind.BOOL),
    Field("description", required=False),
)

MILESTONE = Record.of(
    "url",
    "html_url",
    "labels_url",
    Field("id", Kind.LONG),
    "node_id",
    Field("number", Kind.LONG),
    "title",
    Field("description", required=False),
    Field("creator", Kind.OBJECT, USER, required=False),
    Field("open_issues", Kind.LONG),
    Field("closed_issues", Kind.LONG),
    Field("state", allowed=STATES),
    Field("created_at", Kind.TIMESTAMP),
    Field("updated_at", Kind.TIMESTAMP),
    Field("due_on", Kind.TIMESTAMP, required=False),
    Field("closed_at", Kind.TIMESTAMP, required=False),
)

REACTIONS = Record.of(
    "url",
    Field("total_count", Kind.LONG),
    Field("thumbs_up", Kind.LONG, alias="+1"),
    Field("thumbs_down", Kind.LONG, alias="-1"),
    Field("laugh", Kind.LONG),
    Field("hooray", Kind.LONG),
    Field("confused", Kind.LONG),
    Field("heart", Kind.LONG),
    Field("rocket", Kind.LONG),
    Field("eyes", Kind.LONG),
)

PULL_REQUEST = Record.of(
    "url",
    "html_url",
    "diff_url",
    "patch_url",
    Field("merged_at", Kind.TIMESTAMP, required=False),
)

ISSUE_TYPE = Record.of(
    Field("id", Kind.LONG),
    "node_id",
    "name",
    Field("description", required=False),
    Field("color", required=False),
    Field("created_at", Kind.TIMESTAMP),
    Field("updated_at", Kind.TIMESTAMP),
    Field("is_enabled", Kind.BOOL),
)

SUB_ISSUES = Record.of(
    Field("total", Kind.LONG),
    Field("completed", Kind.LONG),
    Field("percent_completed", Kind.LONG),
)

DEPENDENCIES = Record.of(
    Field("blocked_by", Kind.LONG),
    Field("total_blocked_by", Kind.LONG),
    Field("blocking", Kind.LONG),
    Field("total_blocking", Kind.LONG),
)

ISSUE = Record.of(
    "url",
    "repository_url",
    "labels_url",
    "comments_url",
    "events_url",
    "html_url",
    Field("id", Kind.LONG),
    "node_id",
    Field("number", Kind.LONG),
    "title",
    Field("user", Kind.OBJECT, USER),
    Field("labels", Kind.ARRAY, LABEL),
    Field("state", allowed=STATES),
    Field("locked", Kind.BOOL),
    Field("assignees", Kind.ARRAY, USER),
    Field("milestone", Kind.OBJECT, MILESTONE, required=False),
    Field("comments", Kind.LONG),
    Field("created_at", Kind.TIMESTAMP),
    Field("updated_at", Kind.TIMESTAMP),
    Field("closed_at", Kind.TIMESTAMP, required=False),
    Field("assignee", Kind.OBJECT, USER, required=False),
    "author_association",
    Field("issue_field_values", Kind.ARRAY),
    Field("type", Kind.OBJECT, ISSUE_TYPE, required=False),
    Field("active_lock_reason", required=False),
    Field("draft", Kind.BOOL, required=False),
    Field("pull_request", Kind.OBJECT, PULL_REQUEST, required=False),
    Field("body", required=False),
    Field("closed_by", Kind.OBJECT, USER, required=False),
    Field("reactions", Kind.OBJECT, REACTIONS),
    "timeline_url",
    Field("performed_via_github_app", Kind.OBJECT, required=False),
    Field("state_reason", required=False),
    Field("pinned_comment", required=False, quoted=True),
    Field("sub_issues_summary", Kind.OBJECT, SUB_ISSUES, required=False),
    Field("issue_dependencies_summary", Kind.OBJECT, DEPENDENCIES, required=False),
)

# A relaxed schema that also accepts payloads from other clients. The landed form is unchanged.
WIDENED_ISSUE = (
    ISSUE.changed("state", allowed=(*STATES, "merged"))
    .changed("issue_field_values", required=False)
    .with_part(USER, USER.changed("user_view_type", required=False))
    .with_part(
        REACTIONS,
        REACTIONS.changed("thumbs_up", fallback="thumbs_up").changed(
            "thumbs_down", fallback="thumbs_down"
        ),
    )
)
