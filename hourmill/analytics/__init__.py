"""Reports on repositories, users and event payloads."""
