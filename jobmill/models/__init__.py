"""Models trained on job postings, stored jobs and link checks."""
