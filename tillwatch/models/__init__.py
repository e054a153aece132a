"""Models fitted on transaction history."""
