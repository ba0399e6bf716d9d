"""Statistical and machine learning models of customers, demand and ratings."""
