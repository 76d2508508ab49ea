"""DataFrame operators: windows, scans, event-time replay, sessions, count windows."""
