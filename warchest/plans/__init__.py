"""The warehouse models and the dashboards they serve, declared as DataFrame plans."""
