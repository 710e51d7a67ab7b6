"""Readers that parse raw vendor payloads and files into typed rows. Malformed payloads never raise an exception."""
