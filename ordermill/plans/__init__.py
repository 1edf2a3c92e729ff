"""End-to-end setup, extract and report jobs, composed from the other packages."""
