"""Predictive models for unknown viewers, unreleased titles and the week after the report."""
