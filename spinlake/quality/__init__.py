"""Data quality gates for the refresh job, and audits of the topic and the lake."""
