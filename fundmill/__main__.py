import sys

from fundmill.cli import main

sys.exit(main())
