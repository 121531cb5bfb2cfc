"""Validate and profile the API's JSON payloads and normalize them into flat observation rows."""
