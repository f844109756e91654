"""DataFrame operators: the order detail, aggregations, merges, keys and data checks."""
