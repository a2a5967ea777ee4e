"""Jobs for predicting customer activity outcomes."""
