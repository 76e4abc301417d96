"""Look up cast member portraits in an external service and cache the results."""
