"""DataFrame operators shared by the jobs. All of them handle heavily skewed keys."""
