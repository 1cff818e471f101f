"""Statistical salary models, fitted and applied with Spark."""
