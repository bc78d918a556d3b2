"""End-to-end jobs that combine validation checks and publish the result tables."""
