"""Plans that compose operators into marts, and the jobs that publish them."""
