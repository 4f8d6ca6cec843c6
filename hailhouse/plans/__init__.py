"""Reporting views over the star schema, and the physical layouts that speed them up."""
