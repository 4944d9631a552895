"""Scheduled service that refreshes the history, then computes and publishes both reports."""
