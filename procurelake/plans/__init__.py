"""Composed cleaning chains, the gold build, the refresh and the report jobs."""
