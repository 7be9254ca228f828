"""The crash analyses, reports, trend and data-quality jobs."""
