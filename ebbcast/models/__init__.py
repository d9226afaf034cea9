"""Training, tuning, persistence and inference for the outflow models.

Samples stay on the executors. Only aggregates, coefficients, trees and scores are collected.
"""
