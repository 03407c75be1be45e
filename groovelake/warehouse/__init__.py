"""Star schema with four dimensions and six fact tables partitioned by month."""
