"""Credit card default: profile accounts, derive features, compare and tune models, score risk."""
