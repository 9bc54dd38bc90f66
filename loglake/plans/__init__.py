"""Batch jobs over the lake: views, serving tables, reports and audits."""
