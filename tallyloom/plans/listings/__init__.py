"""Job listings: parse scraped cards, maintain the listing table, build reports and model pay."""
