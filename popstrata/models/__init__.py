"""Statistical models of popularity and longevity."""
