"""Reusable DataFrame transformations shared by the jobs, audits and reports."""
