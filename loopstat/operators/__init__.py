"""DataFrame-to-DataFrame jobs over readings, buckets and the station network."""
