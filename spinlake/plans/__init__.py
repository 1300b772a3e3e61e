"""Multi-step jobs: model refresh, the daily run, backfills and lake maintenance."""
