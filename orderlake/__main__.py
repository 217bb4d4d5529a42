import sys

from orderlake.cli import main

sys.exit(main())
