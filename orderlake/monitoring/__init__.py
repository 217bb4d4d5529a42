"""Monitoring checks for load jobs and the data they write."""
