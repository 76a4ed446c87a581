"""Reports on the loaded charge lines: spend, billing errors and linked invoices."""
