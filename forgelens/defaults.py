"""Default limits for extraction and reporting."""

REPO_LIMIT = 200
WINDOW_DAYS = 30
PAGE_SIZE = 100
PREVIEW_LINES = 20
