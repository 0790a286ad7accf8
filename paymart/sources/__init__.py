"""Readers for the message topic, landed RAW rows, CSV drops, stored tables and JDBC."""
