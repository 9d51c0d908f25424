"""Structured Streaming jobs: keyed stores kept current from changelogs,
streaming enrichment, deduplication, window joins and list views."""
