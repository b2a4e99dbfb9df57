"""Movie ratings: catalog, rating statistics, audiences, published reports and site data."""
