"""Create the warehouse and load its dimensions and facts."""
