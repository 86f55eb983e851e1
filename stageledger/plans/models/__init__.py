"""Models of score missingness and delivery delays, and nonresponse weights that adjust for missing scores."""
