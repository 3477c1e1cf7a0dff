"""Reading and writing: the stored library, landed payloads, exports."""
