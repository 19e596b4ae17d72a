"""Scheduled jobs: daily loads, dashboard tables and chat reports."""
