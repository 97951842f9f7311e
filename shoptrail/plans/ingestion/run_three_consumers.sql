SELECT sink, row_count, row_count >= 1000 AS ready FROM (${sink_counts})
