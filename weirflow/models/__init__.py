"""MLlib models trained on and applied to the transaction history."""
