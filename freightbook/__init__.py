"""Apache Spark pipeline that loads client-uploaded carrier invoices into an audited fact table."""
