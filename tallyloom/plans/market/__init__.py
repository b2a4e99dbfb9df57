"""Market quotes: index moves, breadth, sector ranks, anomalies and daily price history."""
