"""Audience analytics: builds the audience report and its breakdowns from the raw viewing log."""
