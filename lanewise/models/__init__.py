"""Lead time models. Parameters that scale with the network are stored as tables, fitted and applied with Spark."""
