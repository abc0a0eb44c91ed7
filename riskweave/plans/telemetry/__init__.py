"""Dashboard queries and alert conditions over scraped metrics."""
