"""Reading the hiring tables and the landing bucket."""
