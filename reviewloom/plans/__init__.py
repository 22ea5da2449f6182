"""End-to-end jobs that curate raw dump files, train and store models, and score requests."""
