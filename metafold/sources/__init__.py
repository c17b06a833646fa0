"""Readers and writers: stored responses, exported lines, API calls, remote fetches and JSON sinks."""
