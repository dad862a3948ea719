"""Statistical models fitted to clean bars."""
