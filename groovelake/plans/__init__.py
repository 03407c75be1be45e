"""Multi-job pipelines that can be safely restarted after an interruption at any point."""
