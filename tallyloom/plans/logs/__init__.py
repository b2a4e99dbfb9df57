"""Plain text and log file analytics: word counts, top search terms and order logs."""
