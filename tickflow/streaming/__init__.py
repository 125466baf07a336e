"""Restartable streaming jobs: stateful per-partition summarizer, watermark summarizer, intake, feed and state upsert."""
