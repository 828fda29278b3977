"""Fit, save, apply and evaluate the decision tree and the random forest."""
