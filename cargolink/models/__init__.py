"""Models trained on reconciled data for imputation, prediction and anomaly detection on bills."""
