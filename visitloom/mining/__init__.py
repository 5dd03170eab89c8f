"""Graph analytics and frequent pattern mining over clicks and orders."""
