"""Read-only audits of the feed's files, data quality and consistency across stores."""
