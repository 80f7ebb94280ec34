"""End-to-end jobs and query functions of (session, data folder)."""
