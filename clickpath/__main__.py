import sys

from clickpath.cli import main

sys.exit(main())
