"""Provider pipelines: jobs that process each provider's data from landing through raw and staging to curated."""
