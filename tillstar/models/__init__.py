"""Statistical models fitted to historical sales."""
