"""Jobs that write to the feed's stores, along with the queries that run each job on a snapshot."""
