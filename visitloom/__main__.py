import sys

from visitloom.cli import main

sys.exit(main())
