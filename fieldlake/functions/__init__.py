"""Row-level column expressions that require no shuffle."""
